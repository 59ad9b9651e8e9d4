"""Entry point for ``python -m pagetide`` and ``spark-submit``."""

from pagetide.cli import main

if __name__ == "__main__":
    main()
