"""Table specs, the path-based warehouse and workbook decoding."""
