"""Entry point for ``python -m playstrata``."""

from playstrata.cli import main

if __name__ == "__main__":
    main()
