"""Entry point for ``python -m kinweave`` and for spark-submit."""

from kinweave.cli import main

if __name__ == "__main__":
    main()
