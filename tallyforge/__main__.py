"""Entry point for ``python -m tallyforge`` and for ``spark-submit``."""

from tallyforge.cli import main

if __name__ == "__main__":
    main()
