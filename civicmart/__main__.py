"""Entry point for ``python -m civicmart`` and for ``spark-submit``."""

from civicmart.cli import main

if __name__ == "__main__":
    main()
