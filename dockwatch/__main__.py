"""Entry point for ``python -m dockwatch`` and for ``spark-submit``."""

from dockwatch.cli import main

if __name__ == "__main__":
    main()
