"""Command-line entry point; see ``cli``."""

from reelmood.cli import main

if __name__ == "__main__":
    main()
