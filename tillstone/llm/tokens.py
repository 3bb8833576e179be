"""Batch tokenization with a byte-level BPE vocabulary.

The vocabulary is loaded from a ``tokenizers`` file, and the token ids match that library's output. Merges never cross
the start of a word, so each distinct word in a batch is encoded only once, using the faster ``tiktoken``.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tillstone.llm.arrays import to_binary_array, sizes_to_offsets, flatten

# The pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """Mappings from token bytes and special token strings to token ids."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE vocabulary with ids in merge order. Raises ``ValueError`` for other tokenizers."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} do not follow its merges")

        # The file stores printable bytes as themselves and maps the others to code points starting at 256.
        printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
        )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        ordinary = {
            token: rank
            for token, rank in model["vocab"].items()
            if token not in special
        }
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in ordinary.items()
            },
            special,
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        id_to_bytes = {token_id: token for token, token_id in self.ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]


class Encoder:
    """Tokenizer for binary columns of valid UTF-8. Special tokens in the text are recognised, but none are added."""

    def __init__(self, vocabulary: Vocabulary, dtype: np.dtype):
        self._bpe = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=vocabulary.special,
        )
        self._sizes = np.array(
            [len(token) for token in vocabulary.spellings()], np.int32
        )
        self._dtype = dtype
        # A space followed by one of these bytes always starts a token, regardless of the preceding text.
        self._opens_word = np.arange(256) > 32
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in vocabulary.special),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == 32) & self._opens_word[data[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_ids, token_offsets = flatten(
            self._encode_words(words.dictionary).take(words.indices), self._dtype
        )
        return token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words in one call. The rest start a document and must be encoded individually."""
        data, offsets = flatten(words)
        is_batchable = (data[offsets[:-1]] == 32) & self._opens_word[
            data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        ]
        batch_data, batch_offsets = flatten(words.filter(is_batchable))
        token_ids = self._ids(batch_data.tobytes())
        batched = to_binary_array(
            token_ids,
            np.searchsorted(sizes_to_offsets(self._sizes[token_ids]), batch_offsets),
        )
        unbatched = pa.array(
            [
                self._ids(word).tobytes()
                for word in words.filter(~is_batchable).to_pylist()
            ],
            pa.binary(),
        )
        indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(batched) + np.cumsum(~is_batchable),
            )
            - 1
        )
        return pa.concat_arrays([batched, unbatched]).take(indices)

    def _ids(self, text: bytes) -> np.ndarray:
        return self._bpe.encode_to_numpy(text.decode(), allowed_special="all").astype(
            self._dtype
        )
