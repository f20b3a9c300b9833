"""Entry point for ``python -m placecast`` and ``spark-submit``."""

from placecast.cli import main

if __name__ == "__main__":
    main()
