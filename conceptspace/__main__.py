"""The entry point for ``python -m conceptspace`` and ``spark-submit``."""

from conceptspace.cli import main

if __name__ == "__main__":
    main()
