"""Run a corpus operator from the command line."""

from grandstand.llm.cli import main

if __name__ == "__main__":
    main()
