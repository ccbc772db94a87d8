"""Delivered report files: manifest, format choice and scans."""
