"""Sources and sinks: input tables, the raw snapshot store, processed splits,
training text exports, the model file and stored predictions."""
