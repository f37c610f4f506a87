"""CLI entry point for ``python -m phrasecast`` and ``spark-submit``."""

from phrasecast.cli import main

if __name__ == "__main__":
    main()
