"""Statistical models for the 0/1/2 gene-by-sample dosage matrix and for site quality.

Sample data always stays distributed. Only model parameters are collected, and their size is
checked first.
"""
