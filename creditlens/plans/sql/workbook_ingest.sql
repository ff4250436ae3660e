-- Analysis-sheet cells of kept workbook files tagged with officer and file number.
WITH {workbooks}
SELECT c.path, f.officer, f.file_no, c.row, c.col, c.value FROM wb_cells c JOIN wb_files f ON c.path = f.path
