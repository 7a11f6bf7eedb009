"""Jobs that write and maintain warehouse tables. Each can be interrupted at any point and safely rerun."""
