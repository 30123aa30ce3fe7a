"""CLI entry point. Run with `python -m newsloom`, or pass this file to `spark-submit`."""

from newsloom.cli import main

if __name__ == "__main__":
    main()
