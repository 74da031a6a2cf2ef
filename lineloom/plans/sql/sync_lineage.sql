-- uses: new_processes
SELECT * FROM new_processes
