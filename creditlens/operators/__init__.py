"""DataFrame-to-DataFrame operators of the credit analytics."""
