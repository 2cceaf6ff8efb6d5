"""CLI entry point for `python -m waystone` and `spark-submit`."""

from waystone.cli import main

if __name__ == "__main__":
    main()
