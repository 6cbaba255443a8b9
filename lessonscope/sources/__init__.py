"""Reading the dataset, CSV sources and sinks, and stored results."""
