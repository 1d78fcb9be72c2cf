"""CLI entry point for `python -m sealframe` and `spark-submit`."""

from sealframe.cli import main

if __name__ == "__main__":
    main()
