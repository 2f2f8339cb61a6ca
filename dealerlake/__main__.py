"""Run a dealerlake job from the command line."""

from dealerlake.cli import main

main()
