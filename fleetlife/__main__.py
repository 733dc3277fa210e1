"""CLI entry point for ``python -m fleetlife`` and ``spark-submit``."""

from fleetlife.cli import main

if __name__ == "__main__":
    main()
