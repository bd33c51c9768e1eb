"""Jobs that chain operators with their sources and sinks."""
