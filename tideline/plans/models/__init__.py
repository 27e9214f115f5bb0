"""Predictive models trained on topic records and the profile history."""
