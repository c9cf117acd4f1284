"""DataFrame operators: joins, ordering, preparation, splitting, profiling and smoothing."""
