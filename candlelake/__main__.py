"""CLI entry point: `python -m candlelake --help`."""

from candlelake.cli import main

if __name__ == "__main__":
    main()
