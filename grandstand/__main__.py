"""Entry point for ``python -m grandstand`` and for spark-submit."""

from grandstand.cli import main

if __name__ == "__main__":
    main()
