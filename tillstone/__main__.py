"""Entry point for ``python -m tillstone`` and ``spark-submit``."""

from tillstone.cli import main

if __name__ == "__main__":
    main()
