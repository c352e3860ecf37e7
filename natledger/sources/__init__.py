"""File I/O for log directories, table directories and exports."""
