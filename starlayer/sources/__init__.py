"""Reading landed data, snapshot tables and catalog registration."""
