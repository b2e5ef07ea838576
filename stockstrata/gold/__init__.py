"""Gold layer: fact tables and their conformed dimensions."""
