"""The road list: loading, history, network structure and traffic per segment."""
