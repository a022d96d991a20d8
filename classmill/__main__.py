"""Entry point for ``python -m classmill``."""

from classmill.cli import main

main()
