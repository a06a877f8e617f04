"""Jobs that read and update a warehouse. Each can be safely interrupted at any point and rerun."""
