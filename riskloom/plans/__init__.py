"""End-to-end jobs composed from the operators. Each takes paths, writes its outputs and is safe to rerun."""
