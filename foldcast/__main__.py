"""CLI entry point for `python -m foldcast` and `spark-submit`."""

from foldcast.cli import main

if __name__ == "__main__":
    main()
