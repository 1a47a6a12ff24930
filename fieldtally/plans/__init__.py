"""Restartable batch jobs that chain sources, operators and sinks."""
