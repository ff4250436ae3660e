-- Workbook files a run would read, with officer folder, file name and per-folder file number.
WITH {workbooks}
SELECT path, officer, file_name, file_no FROM wb_files
