"""Run one job by name: python -m lokerlens JOB FOLDER."""

from .cli import main

main()
