"""Entry point for ``python -m fetchframe`` and for ``spark-submit``."""

from fetchframe.cli import main

if __name__ == "__main__":
    main()
