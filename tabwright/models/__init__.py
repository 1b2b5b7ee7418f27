"""Gradient-boosted trees: training, early stopping, validation, hyperparameter search and explainability.

All training runs on the executors. Only trees and a few statistics per feature, fold or boosting round are collected.
"""
