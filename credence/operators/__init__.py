"""DataFrame -> DataFrame operators: preparation, splitting, features,
models, evaluation and profiling."""
