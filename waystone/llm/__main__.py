"""Run as `python -m waystone.llm` or with `spark-submit`."""

from waystone.llm.cli import main

if __name__ == "__main__":
    main()
