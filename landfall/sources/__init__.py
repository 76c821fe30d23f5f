"""Readers for the landing layer and the product catalog.

The landing layer is a listing of delivered files (``landing_files``) and their raw lines
(``extract_lines``). These readers choose the current delivery of each path, check headers and bind
each line's fields to the event columns by header name.
"""
