"""Reading extracts and master data, storing layers, and exports."""
