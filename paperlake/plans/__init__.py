"""Restartable batch jobs that move papers from the sources through the lake to the marts."""
