"""The rating study as a pipeline of stages that exchange data through persisted results."""
