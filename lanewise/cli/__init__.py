"""The command line. A command is a function that takes the session and the parsed arguments by name."""
