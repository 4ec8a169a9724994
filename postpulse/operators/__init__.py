"""DataFrame-to-DataFrame operators.  None of them does I/O."""
