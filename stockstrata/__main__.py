"""Command-line entry point."""

from stockstrata.cli import main

if __name__ == "__main__":
    main()
