"""Pluggable models: span scorers, sentence encoders, text classifiers, k-NN.

A model is described on the driver by a small picklable spec and loaded at
most once per Python worker (see ``base.cached``).  Deterministic stand-ins
make every stage testable without trained weights; adapters for the real
libraries import them lazily.
"""
