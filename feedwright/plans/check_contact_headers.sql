SELECT feed_file, line AS header,
       line = 'first_name,last_name,company_name,address,city,county,state,zip,age,phone1,phone2,email,web' AS same_order,
       len(string_split(line, ',')) = 13 AND list_sort(list_transform(string_split(line, ','), lambda x: lower(trim(x)))) =
         list_sort(['first_name','last_name','company_name','address','city','county','state','zip','age','phone1','phone2','email','web']) AS same_names
FROM contact_feed WHERE line_no = 1
