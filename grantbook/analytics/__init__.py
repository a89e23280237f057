"""Trends and profiles of patents, companies, inventors, countries and technologies."""
