"""Command-line entry point: ``python -m fleetgauge --help``."""

from fleetgauge.cli import main

if __name__ == "__main__":
    main()
