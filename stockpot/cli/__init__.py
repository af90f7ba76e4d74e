"""Command-line interface. Each command is a library function whose parameters are exposed as options."""
