"""Jobs that compose the operators over a data folder, and their reference SQL."""
