"""Structured Streaming jobs that incrementally update features and predictions as files arrive.

Each job checkpoints under its output directory, so rerunning it with the same directory resumes where it stopped.
"""
