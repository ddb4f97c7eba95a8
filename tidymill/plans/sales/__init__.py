"""Pipelines for three sales datasets: confectionery shipments, online orders and store orders."""
