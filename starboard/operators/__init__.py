"""DataFrame operators: cleaning, parsing, splitting, profiling and modelling."""
