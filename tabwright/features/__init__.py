"""Fleet feature definitions, as DataFrame transformations shared by batch and streaming jobs."""
