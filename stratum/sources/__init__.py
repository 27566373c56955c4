"""Reading and writing dumps and layer tables; landing discovery; the layer catalog."""
