"""CLI entry point, run with `python -m tickloom` or as the application file for `spark-submit`."""

from tickloom.cli import main

if __name__ == "__main__":
    main()
