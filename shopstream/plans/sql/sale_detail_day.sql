SELECT * FROM sale_detail_raw WHERE dt = '2025-11-09'
