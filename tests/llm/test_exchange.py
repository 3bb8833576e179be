import pytest

from tillstone.llm import exchange


@pytest.mark.parametrize(
    ("words", "false_matches"),
    [(1 << 20, range(3)), (1, [4000])],
    ids=["sparse", "full"],
)
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, words, false_matches):
    monkeypatch.setattr(exchange, "_BITMAP_WORDS", words)
    flags = dict(
        exchange.with_possible_match(
            spark.range(5000), spark.range(1000), "id", "possible"
        ).collect()
    )
    assert all(flags[key] for key in range(1000))
    assert sum(flags[key] for key in range(1000, 5000)) in false_matches
