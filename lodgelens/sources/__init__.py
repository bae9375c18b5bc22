"""I/O for input sheets, warehouse tables, saved models and the photo service."""
