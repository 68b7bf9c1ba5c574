"""Runnable steps and whole jobs: each takes a session and the folder of landed tables."""
