"""Entry point for ``spark-submit`` and ``python -m footfall``."""

from footfall.cli import main

if __name__ == "__main__":
    main()
